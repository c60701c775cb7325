"""Data sources and sinks: extracts, databases, workbooks and text files."""
