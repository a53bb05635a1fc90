"""Generic DataFrame operators, independent of the page, connection and building domains."""
