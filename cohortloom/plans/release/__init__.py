"""Build, publish and compare the versioned datasets that researchers download."""
