"""Pipeline jobs. Each job reads input tables or paths, applies operators and writes its outputs."""
