"""The jobs: loads, reports and analyses built from the operators."""
