"""Shared storage utilities: publishing, scratch directories, batch tables and the XLSX container."""
