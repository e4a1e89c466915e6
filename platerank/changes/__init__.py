"""Change data capture (CDC) and jobs that read, audit and compact the change log."""
