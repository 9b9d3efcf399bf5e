import sys

from filinglens.cli import main

sys.exit(main())
