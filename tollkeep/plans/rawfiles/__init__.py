"""Loading and inspecting raw CSV backups."""
