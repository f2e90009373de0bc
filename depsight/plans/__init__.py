"""End-to-end jobs: each reads the landed tables below a root folder and runs one study step."""
