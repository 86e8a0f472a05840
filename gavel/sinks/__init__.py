"""Writers for the stored tables and exports."""
