"""End-to-end jobs: loads, syncs, reports and the table store they publish to."""
