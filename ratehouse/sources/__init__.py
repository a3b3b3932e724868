"""Quote sources and sinks: the publisher, daily files, JSON records and databases."""
