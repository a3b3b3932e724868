"""Load jobs: daily files to staging, and staging to the currency dimension and quote fact table."""
