"""Load orchestration: table definitions, warehouse load methods, run settings and the nightly run."""
