"""Derive current state, point-in-time snapshots, change feeds and compacted histories from backup histories."""
