"""Writers: catalog tables, period snapshots, delimited text, row dumps, publish."""
