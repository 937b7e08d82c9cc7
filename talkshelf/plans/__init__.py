"""The catalogue's jobs as DataFrame plans (inputs in, lazy result out)."""
