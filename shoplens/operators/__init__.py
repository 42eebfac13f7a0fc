"""DataFrame transformations for shop analytics. Inputs are cleaned tables unless documented otherwise."""
