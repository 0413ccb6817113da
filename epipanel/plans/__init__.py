"""Query plans for the panel's stages, assembly, reports and tidy analysis tables."""
