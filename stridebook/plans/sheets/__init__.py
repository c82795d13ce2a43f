"""Jobs that keep athletes' log spreadsheets up to date."""
