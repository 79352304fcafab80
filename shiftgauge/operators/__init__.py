"""Generic DataFrame operators, independent of the contact centre domain."""
