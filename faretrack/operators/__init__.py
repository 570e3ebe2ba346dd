"""DataFrame -> DataFrame operators; batch and stream share them where they are stateless."""
