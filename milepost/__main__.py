from milepost.cli import main

raise SystemExit(main())
