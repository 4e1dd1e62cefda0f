"""Generic DataFrame operators, independent of postings and labels."""
