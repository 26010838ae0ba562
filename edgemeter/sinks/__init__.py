"""Writers for snapshots, event files and log exports, and their corresponding readers."""
