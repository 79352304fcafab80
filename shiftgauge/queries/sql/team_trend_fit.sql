FROM trends
