SELECT * FROM pulled_snapshots
