"""Record sources: the topic envelope (batch or stream) and JSON-lines files."""
