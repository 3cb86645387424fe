"""Readers and writers for raw trip files, the monthly layers and the result store."""
