"""Case investigation tools for analysts: evidence, allow rules, attribution and correlation."""
