"""Generic, skew-tolerant DataFrame operators with no accident-specific logic."""
