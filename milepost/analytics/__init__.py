"""Advanced analytics: duplicate detection, black spots, victim allocation and ML models."""
