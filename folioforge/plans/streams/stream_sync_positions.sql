SELECT * FROM sync_positions
