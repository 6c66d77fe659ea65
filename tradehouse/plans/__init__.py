"""Multi-step batch jobs that read sources and maintain persisted tables."""
