"""DataFrame-to-DataFrame transformations that neither take paths nor publish output."""
