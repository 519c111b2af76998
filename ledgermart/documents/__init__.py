"""Process JSON documents that have no predefined schema."""
