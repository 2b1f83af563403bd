"""Writers for wide tables and XLSX workbooks."""
