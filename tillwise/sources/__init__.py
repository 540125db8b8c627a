"""Reading inputs, materializing intermediate results and writing outputs."""
