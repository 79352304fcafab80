FROM predictions
