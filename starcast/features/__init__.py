"""Features for user-business pairs, fitted once and shared by training and scoring."""
