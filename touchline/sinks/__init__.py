"""Writers: CSV and JSON exports and the dated snapshot history."""
