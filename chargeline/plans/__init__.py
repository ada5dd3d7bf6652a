"""Job plans: the derived datasets of one landing root and the stage runners."""
