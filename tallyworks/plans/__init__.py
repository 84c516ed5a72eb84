"""Jobs that write tables. Each class manages one storage location and runs its stages in order."""
