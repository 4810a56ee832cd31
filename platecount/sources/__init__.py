"""Data sources: input tables, landing files, wide CSV histories and monthly workbooks."""
