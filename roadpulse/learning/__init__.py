"""Linear speed models: sufficient statistics, fitting and scoring."""
