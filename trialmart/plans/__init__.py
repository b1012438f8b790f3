"""End-to-end jobs that read and write folders: extract, load, merge, delete and export."""
