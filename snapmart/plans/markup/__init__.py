"""Reports on programme markup: the prerequisite and outcome topics of each programme."""
