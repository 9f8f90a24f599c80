${latest_snapshots}
