"""Models trained on the backups: late payments, bill amounts, ratings and payment behaviour."""
