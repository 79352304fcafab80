FROM team_days
