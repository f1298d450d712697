"""Reading input tables and remittance file listings; writing report files."""
