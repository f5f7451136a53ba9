"""The three waves of the mailed questionnaire."""
