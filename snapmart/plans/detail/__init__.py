"""Load the detail layer from the staging logs."""
