"""Export tables as text records and load text records into typed tables."""
