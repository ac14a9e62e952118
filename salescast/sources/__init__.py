"""Table scans, CSV import and export, versioned table writes and the store feed."""
