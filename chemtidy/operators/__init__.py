"""Generic DataFrame -> DataFrame operators that the domain jobs compose."""
