"""Load raw sheets, files and responses into clean, typed funding tables."""
