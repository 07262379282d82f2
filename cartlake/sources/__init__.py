"""Input sources: table definitions and readers for exports, CSV files, uploads and documents."""
