"""Generic DataFrame transformations driven by table specs."""
