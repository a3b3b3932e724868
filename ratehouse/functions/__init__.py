"""Native column expressions (no Python UDFs) for the rate feed's text, numbers and times."""
