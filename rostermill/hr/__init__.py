"""HR domain tables, rules, loads and reports, implemented as DataFrame functions."""
