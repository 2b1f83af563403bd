"""Column expressions: text formatting, number parsing, report slots and spreadsheet markup."""
