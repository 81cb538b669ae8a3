"""Generic warehouse operators: de-duplication, slowly changing dimensions, interval lookups, star queries."""
