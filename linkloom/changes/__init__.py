"""Change feed processing: table merges, history tracking and snapshot diffs."""
