"""Parse raw exchange messages and topic records into typed level rows."""
