"""Jobs: the layered run and the analyses over a folder of tables."""
