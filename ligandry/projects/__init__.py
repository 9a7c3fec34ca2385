"""End-to-end projects: a resumable study and snapshots of its results."""
