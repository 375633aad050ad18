"""Order book history, reconstructed by replaying level changes."""
