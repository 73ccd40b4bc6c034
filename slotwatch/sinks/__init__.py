"""Table writers: date-partitioned stores, the alert outbox and quarantine."""
