"""End-to-end jobs that read a source folder and return a result DataFrame."""
