"""Generic DataFrame -> DataFrame building blocks used by the shelter jobs."""
